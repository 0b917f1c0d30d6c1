"""Operators for preparing language-model training data: quality, licences,
fingerprints, decontamination, mixing, URL filters, WARC archives, sharding,
language-model scores and near duplicates."""
