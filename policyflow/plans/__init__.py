"""Plans: the tables, reports and analytics built from the cleaned feed."""
