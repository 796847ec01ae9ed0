"""Text operators for preparing language-model training data.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a folder:

- ``packing``: fill training sequences with documents, balanced by cost
- ``token_counts``: exact token counts, also of huge texts
- ``topk_search``: exact inner-product search over vectors
- ``katz_model``: n-gram language-model scores
- ``quality``: quality classifier learned from positives and unlabelled text
- ``repeated_spans``: remove runs of sentences that other documents hold
- ``decontamination``: find and cut out benchmark passages
- ``severity``: graded toxicity
- ``jaccard_join``: near-duplicate documents
- ``perspectives``: chat dialogues seen from every speaker's side
- ``resampling``: draw documents whose words are spread like a target's
- ``manifest``: hash trees that prove which documents a data set holds
- ``language_id``: language of a text by a recurrent network over bytes
"""
