"""jobsift.operators"""
