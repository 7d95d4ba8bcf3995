"""Entry point for ``python -m reelgrade`` and ``spark-submit``."""

from reelgrade.cli import main

if __name__ == "__main__":
    main()
