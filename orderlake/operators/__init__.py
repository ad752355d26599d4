"""DataFrame-to-DataFrame operators: cleaning, validation and analyses."""
