"""Column-expression helpers: dates, deterministic draws, fulfilment and validation rules."""
