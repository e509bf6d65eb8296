"""Operations on training text: deduplication, decontamination, scoring, sharding and packing."""
