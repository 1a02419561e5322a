"""Graph algorithms on the route network: centrality, connected components, paths and community detection."""
