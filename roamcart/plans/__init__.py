"""Model definitions: staging, order and customer models, marts."""
