SELECT * FROM $type_pair_counts
