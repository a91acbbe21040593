"""The application file for spark-submit; the package comes with --py-files."""

from encore.cli import main

if __name__ == "__main__":
    main()
