"""Run a job from the command line: ``python -m foldline JOB INPUT_DIR OUTPUT_DIR [--set NAME=VALUE ...]``."""

from foldline.cli import main

if __name__ == "__main__":
    main()
