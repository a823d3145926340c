"""DataFrame-to-DataFrame operators: cleaning, enrichment and scoring,
reports, per-customer sequences, exact order statistics, quota labels and
samples, model features, the forest, and evaluation."""
