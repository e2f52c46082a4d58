"""Graph analytics for the platform: co-investment, community detection and knowledge graph traversal."""
