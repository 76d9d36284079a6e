"""Prepare text corpora for language model training.

| Module | What it does |
| --- | --- |
| `html_text` | Extracts the main content of web pages, removing site-wide boilerplate |
| `licenses` | Detects licence notices and propagates licence files down a directory tree |
| `secret_scan` | Finds and redacts credentials, by pattern and by entropy |
| `quality` | Filters documents by quality rules, and hosts by their documents' failure rate |
| `jaccard` | Clusters near-duplicate documents by exact Jaccard similarity of word shingles |
| `near_copies` | Clusters near-duplicate documents by SimHash fingerprint distance |
| `line_dedup` | Removes duplicate and near-duplicate lines |
| `spelling` | Maps rare spellings to common words at an edit distance of one |
| `collocations` | Finds collocations (strongly associated words) for each language |
| `decontamination` | Finds and removes benchmark passages |
| `mixing` | Upsamples and downsamples sources to target weights |
| `chat` | Renders conversations with a loss mask, in a format that round-trips losslessly |
| `token_store` | Writes token ids with compact document boundaries, and reads them back |

Documents are rows with an integer `doc_id` and a `text`. Null text is treated as empty. Extra columns never affect
an operator. Operators that return documents preserve them, except that an added column overwrites an existing
column of the same name. `queries` applies each operator to the tables in a directory. The rest of the library does
not depend on this package.
"""
