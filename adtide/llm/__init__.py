"""Operations that prepare large text corpora for model training, as Spark jobs."""
