"""Branch banking jobs and reports that compare daily profit-and-loss postings with a monthly budget."""
