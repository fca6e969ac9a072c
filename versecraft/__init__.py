"""versecraft: corpus preparation and genre classification of song texts on Spark.

The library turns landed catalogue search pages, text lookups and stored lyric web
pages into a labelled corpus, prepares texts for learning (cleanse, tokenize, drop
stop words, stem), embeds them with word vectors, trains and cross-validates a
multiclass genre classifier with Spark MLlib, and scores whole tables or streams of
texts with a predicted genre, a confidence and per-genre probabilities.

Layout:

* ``functions``  Column -> Column expressions (text scrubbing, dates, labels, scores).
* ``sources``    declared table schemas, CSV corpus I/O, model persistence.
* ``operators``  DataFrame -> DataFrame building blocks (dedup, joins, embedding, metrics).
* ``ml``         pipeline stages and training (custom stages save with the model).
* ``plans``      end-to-end jobs over a data folder, one function per job.
* ``streaming``  Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
