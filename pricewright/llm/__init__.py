"""Operations for preparing large text collections for language-model training:
deduplication, privacy, quality, mixing, packing and similarity search."""
