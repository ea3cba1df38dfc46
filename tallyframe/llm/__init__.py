"""Text operators for preparing training corpora: filtering, deduplication,
search, scoring, mixing and tokenisation.  Nothing else in the package imports
this subpackage."""
