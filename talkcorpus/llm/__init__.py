"""Preparation of training text for language models.

Every module here is one step of a text pipeline and works on a table of
documents (``doc_id``, ``text`` and any further columns):

* ``substring_dedup``  – passages that an earlier document already has
* ``line_dedup``       – boilerplate lines
* ``exact_dedup``      – documents with equal texts
* ``near_duplicates``  – groups of documents that are almost the same
* ``decontamination``  – documents that quote an evaluation benchmark
* ``quality``, ``toxicity``, ``language`` – classifiers trained on labelled rows
* ``fingerprints``     – short signatures for comparing versions of a text
* ``chat_tree``        – conversations packed as prefix trees
* ``conversation_repair`` – conversations brought back to a sound structure
* ``byte_pairs``       – subword ids and back
* ``token_alignment``  – which tokens of two tokenizers stand for the same characters

``arrays`` and ``tables`` hold what they share.  ``jobs`` applies each step
to a folder of tables.
"""
