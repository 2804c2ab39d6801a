"""Entry point for `python -m rarefold` and spark-submit."""

from rarefold.cli import main

main()
