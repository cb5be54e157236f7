"""Entry point for ``python -m ratesieve`` and for ``spark-submit``."""

from ratesieve.cli import main

main()
