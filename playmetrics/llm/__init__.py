"""Text corpus preprocessing for language model training.

=========================  =====================================================================
``language_id``            Naive Bayes over hashed character n-grams
``url_filter``             Host rules and a weighted term blocklist
``quality_rules``          Fixed rules, then robust outlier detection per language and source
``quality_classifier``     A regularised quadratic discriminant over document statistics
``boilerplate``            Removal of lines repeated across a site's pages
``simhash``                Near-duplicate text detection using Golay-code keys
``embedding_dedup``        Near-duplicate vector detection, tiled along principal axes
``mixing``                 Source mixing to target weights by Pareto order sampling
``packing``                Shortest-pack-first token sequence packing
``warc``                   Reproducible sharded web archives
=========================  =====================================================================

Operators that score or label rows return their input with result columns added; an input column with
the same name as a result is overwritten, and all others pass through. Other operators read only the
columns they name. Empty input produces empty output. ``queries`` binds each operator to a data directory.

Nothing else in the library depends on this package.
"""
