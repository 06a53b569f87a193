"""Generic DataFrame operators that are independent of the event schema and handle key skew."""
