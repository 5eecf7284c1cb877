"""Operations on text corpora for language-model training: filters, scans, deduplication, search,
token accounting, packing and sharding.  Every module holds one operator and its ready job."""
