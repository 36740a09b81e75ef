"""Entry point for running the corpus jobs with ``python -m starcast.llm`` or ``spark-submit``."""

from starcast.llm.cli import main

if __name__ == "__main__":
    main()
