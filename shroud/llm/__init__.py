"""Preparation of text corpora for language-model training.

Every operator takes a documents DataFrame (by default the columns ``doc_id`` and ``text``) and
reads only the columns it names, so further columns never matter:

- ``rules``: quality rules whose cutoffs carry a bound on false rejections.
- ``packing``: token sequences of one length, filled by subset sums.
- ``licenses``: license notices by set similarity with templates.
- ``repeats``: long repeated byte strings by suffix arrays.
- ``near``: near-duplicate documents by a Jaccard join over word shingles.
- ``tokens``: token counts of texts of any length.
- ``chunking``: repeated passages by content-defined chunks.
- ``languages``: language of each word and document by a conditional random field.
- ``quality``: quality scores by quadratic discriminant analysis.
- ``leaks``: benchmark passages inside training documents.
- ``whitening``: embeddings of equal variance in every direction.
- ``mixing``: mixtures of sources by weight.
- ``turns``: repair of conversations with lost, doubled or misplaced turns.
- ``queries``: the jobs over a folder of tables.
"""
