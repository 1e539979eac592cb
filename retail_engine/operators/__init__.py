"""DataFrame-to-DataFrame operators: cleaning, order and customer marts, reports, checks."""
