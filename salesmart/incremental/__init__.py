"""Incremental loads that merge deliveries into existing tables instead of rebuilding them."""
