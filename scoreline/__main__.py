"""Entry point for ``python -m scoreline`` and ``spark-submit``."""

from scoreline.cli import main

if __name__ == "__main__":
    main()
