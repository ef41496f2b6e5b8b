"""Operations of a training-data pipeline: tokenizing, filtering, deduplicating, mixing and formatting text."""
