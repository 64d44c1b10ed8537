"""DataFrame -> DataFrame building blocks: validation, encoders, indexing,
windows, statistics, invoices, scores, notes, tensors, metrics and models."""
