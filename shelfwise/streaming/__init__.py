"""Incremental jobs: daily demand per SKU and received inbound units, from file feeds."""
