-- uses: dependency_paths
SELECT callee AS service_name, caller AS dependent_service, hops FROM dependency_paths
