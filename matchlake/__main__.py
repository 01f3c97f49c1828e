"""Entry point for ``python -m matchlake`` and ``spark-submit matchlake/__main__.py``."""

from matchlake.cli import main

if __name__ == "__main__":
    main()
