"""DataFrame-to-DataFrame operators: parsing, words, traffic sums, ranking, record versions, graphs."""
