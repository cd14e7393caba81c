"""Writers for catalog tables, feed tables and delivery files."""
