"""Entry point for ``python -m wayclock`` and ``spark-submit``."""

from wayclock.cli import main

if __name__ == "__main__":
    main()
