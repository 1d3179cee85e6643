"""Jobs that prepare text for language-model training: cleaning, deduplication, decontamination, sharding, scoring and tokenising."""
