"""Re-export the Bloom filter used to avoid shuffling texts, shared with the map operators."""

from hectagrid.operators.sieve import ADDRESS_BITS, Sifted, sift

__all__ = ["ADDRESS_BITS", "Sifted", "sift"]
