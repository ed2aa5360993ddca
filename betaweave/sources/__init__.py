"""Table readers and writers: Parquet tables, FASTA files, dataset profiles."""
