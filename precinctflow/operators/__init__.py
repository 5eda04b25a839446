"""DataFrame operators: cleaning, imputation, joins, profiles, statistics and ranking."""
