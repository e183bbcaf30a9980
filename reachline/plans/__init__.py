"""Batch jobs. Each reads its inputs, applies the operators and publishes its outputs atomically."""
