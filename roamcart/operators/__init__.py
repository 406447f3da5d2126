"""Column-level building blocks are in roamcart.functions; these are DataFrame operators."""
