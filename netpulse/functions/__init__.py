"""Column expressions: the message codec, validation rules, metric keys and exact sums."""
