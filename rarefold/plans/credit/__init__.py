"""Credit default study: borrower profiling, cleaning and portfolio scoring."""
