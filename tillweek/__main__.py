"""Entry point for ``python -m tillweek`` and for ``spark-submit``."""

from tillweek.cli import main

if __name__ == "__main__":
    main()
