"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

All operators follow the same conventions. Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Texts
are never truncated. Every input row is processed, including duplicates and rows with a null id, and empty input gives
empty output. Operators that add columns overwrite input columns of the same name and pass the rest through; all other
operators ignore columns they don't reference.
"""
