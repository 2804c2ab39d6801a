"""`python -m rarefold.llm`, and the file to hand to spark-submit."""

from rarefold.llm.cli import main

main()
