"""Entry point for ``python -m quillrank`` and ``spark-submit``."""

from quillrank.cli import main

if __name__ == "__main__":
    main()
