"""Class-balanced binary classifiers, implemented as ``pyspark.ml`` estimators over raw features."""
