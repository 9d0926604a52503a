"""Preparing text corpora for language-model training: cleaning, scoring, de-duplication, mixing,
tokenising and packing, each as a Spark job."""
