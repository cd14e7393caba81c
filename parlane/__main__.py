"""Entry point for ``python -m parlane`` and spark-submit."""

from parlane.cli import main

main()
