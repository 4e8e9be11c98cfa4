"""tessera: text, graph and vector analytics as composable Spark DataFrame jobs.

Three families of work, each built from Spark's own relational operators:

* text: tokenizing a corpus, term frequencies, term statistics, posting
  lists and a sorted inverted index;
* graph: mutual (reciprocated) links of a directed graph, triangles,
  components and degree reports;
* vectors: Lloyd's k-means from seed centroids the user supplies.

Sub-packages: ``functions`` (column expressions), ``sources`` (readers and
writers of the plain-text formats), ``operators`` (DataFrame-in,
DataFrame-out steps), ``plans`` (whole jobs over a folder of tables) and
``streaming`` (incremental versions of the jobs).
"""

__version__ = "0.1.0"
