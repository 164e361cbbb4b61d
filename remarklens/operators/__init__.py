"""DataFrame-in, DataFrame-out operators that compose with ``DataFrame.transform``."""
