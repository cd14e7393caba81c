"""Reports on the health of the landing folder, the stored feeds and the deliveries."""
