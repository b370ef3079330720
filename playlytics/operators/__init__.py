"""Table operators: cleaning, joins, rankings, profiles and text scoring."""
