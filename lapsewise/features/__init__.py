"""Point-in-time member features derived from payments, listening logs and member records.

Functions take the member id column as ``key``, so they work on both raw (``msno``) and re-keyed (``new_id``) tables.
"""
