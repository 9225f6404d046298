"""Command-line entry point for the corpus jobs: ``python -m linernotes.llm JOB DATA``."""

from linernotes.cli import main
from linernotes.llm import queries

if __name__ == "__main__":
    main(module=queries)
