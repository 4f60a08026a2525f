"""Entry point for ``python -m chaffline`` and ``spark-submit``."""

from chaffline.cli import main

if __name__ == "__main__":
    main()
