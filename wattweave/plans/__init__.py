"""Wide tables built by applying the operators to a source's feeds."""
