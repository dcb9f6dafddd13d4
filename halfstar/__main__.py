"""Run a job from the command line, with ``python -m halfstar`` or ``spark-submit``."""

from halfstar.cli import main

if __name__ == "__main__":
    main()
