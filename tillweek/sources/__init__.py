"""Read inputs and publish results."""
