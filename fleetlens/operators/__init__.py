"""DataFrame -> DataFrame operators. Each one is a declarative plan that Catalyst optimises."""
