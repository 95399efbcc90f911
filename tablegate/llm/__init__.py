"""Operations on text corpora for language-model training: deduplication, filtering, tokenising and packing.

Every operator takes a DataFrame with at least ``doc_id`` and ``text``.  NULL texts count as empty texts.
"""
