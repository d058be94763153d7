"""Tables updated incrementally by Structured Streaming as basket and coupon files arrive."""
