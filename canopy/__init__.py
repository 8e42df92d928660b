"""canopy: data work around image classification, written as Spark jobs.

The package reads labelled and test manifests, assigns repeatable stratified
folds, decodes and transforms image tables, scores them, computes losses and
metrics per run, fold and epoch, selects checkpoints from training logs, and
averages ensemble members into submissions.

Layout:
  functions/  column expressions (argmax, softmax, tempered softmax, losses, paths)
  operators/  DataFrame in, DataFrame out
  sources/    table readers, manifest ingest, image decoding and sinks
  plans/      whole jobs of (spark, data_dir) that read the named tables
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
