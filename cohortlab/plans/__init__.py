"""Study plans: the cohort build, regional lookups, descriptive tables and the rate model."""
