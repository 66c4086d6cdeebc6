"""Operators for preparing large text collections: de-duplication, filtering, scanning, tokens and models."""
