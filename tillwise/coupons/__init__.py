"""Expected revenue estimation and per-shopper coupon optimization."""
